"""End-to-end batch jobs, from input locations to saved results."""
