"""End-to-end jobs that combine operators with parameters, inputs and result tables."""
