"""DataFrame-to-DataFrame steps of the load: cleansing, keys, the star schema, audits, profiles."""
