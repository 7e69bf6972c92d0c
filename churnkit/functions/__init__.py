"""Column expressions shared across operators; see ``columns``."""
