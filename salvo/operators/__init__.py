"""DataFrame-to-DataFrame operators: decode, export, validate, enrich, aggregate."""
