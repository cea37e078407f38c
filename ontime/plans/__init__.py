"""Flight-specific plans: selection and cleaning, states, reports, checks, refresh."""
