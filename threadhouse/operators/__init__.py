"""DataFrame-to-DataFrame building blocks: cleaning, dimensions, reports,
activity, quality checks, order statistics, reply graphs, sketches and models."""
