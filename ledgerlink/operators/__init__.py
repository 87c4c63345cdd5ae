"""DataFrame-to-DataFrame operators: joins, lookups, snapshots, ordered prefix aggregates, state, validation, sketches and parsers."""
