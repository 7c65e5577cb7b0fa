{{flat_events}}
