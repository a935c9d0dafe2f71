"""Market basket analysis: product pairs, bundles, families and substitutes."""
