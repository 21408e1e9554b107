"""Business models composed from operators, one module per subject area."""
