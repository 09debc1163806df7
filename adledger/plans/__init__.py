"""The job plans, one module per area of the daily batch."""
