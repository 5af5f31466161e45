"""End-to-end analyses: commuter shares, resident gender totals, input audit,
coverage reports and the keyed-text batch jobs."""
