"""Small per-symbol models. Spark handles row selection, splitting and distribution."""
