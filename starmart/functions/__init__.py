"""Column expressions shared by all models. None depends on the session's time zone."""
