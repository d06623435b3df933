"""Ready-made jobs over the landed line tables, one module per input."""
