"""DataFrame operators: cleaning, ordering, sessions, journeys, attribution models, reports."""
