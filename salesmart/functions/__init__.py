"""Column expressions: loose text matching, parsing, time spans, measures."""
