"""Column expressions: text decoders, cell indices and grid geometry."""
