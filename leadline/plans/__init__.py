"""The extracts, the three delivery marts and the job that publishes them."""
