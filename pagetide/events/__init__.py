"""Event representations: raw feed lines, JSON bytes and typed columns."""
