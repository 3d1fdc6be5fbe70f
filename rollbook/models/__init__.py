"""Models for outreach and planning. Predictive models are evaluated on held-out data."""
