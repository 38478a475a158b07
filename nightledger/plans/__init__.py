"""Jobs that modify a warehouse. Each can be safely restarted after an interruption at any point."""
