"""DataFrame operators: funnels, reports, tag rules, enrichment, identity, profiles."""
