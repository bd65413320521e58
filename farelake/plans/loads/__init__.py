"""Jobs that load source files into trip tables. Each can be rerun after an interruption."""
