"""End-to-end jobs that combine operators, write outputs, and can be rerun after an interruption."""
