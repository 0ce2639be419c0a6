"""DataFrame-to-DataFrame operators; each works on batch tables and on streams."""
