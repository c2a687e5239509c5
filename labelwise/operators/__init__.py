"""DataFrame -> DataFrame building blocks: profiles, sampling, scaling, models, metrics."""
