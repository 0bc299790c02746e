"""DataFrame-to-DataFrame operators: merges, features, quality checks, profiles, intervals."""
