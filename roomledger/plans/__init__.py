"""Pipelines that combine multiple reports, rules or repairs and publish the results as a single release."""
