"""DataFrame operators: review features, statistics, ID3 trees, scoring, models, versions and sketches."""
