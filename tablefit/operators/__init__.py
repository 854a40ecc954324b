"""DataFrame operators: frames, profiles, splits, features, models, neighbours, runs and scoring."""
