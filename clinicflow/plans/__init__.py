"""Multi-step workflows that read tables, chain operators and publish one new snapshot."""
