"""Column-level functions: time parsing, text rules and order documents."""
