"""DataFrame operators of the outreach jobs: cleaning, features, routing,
lists, reports, encoding, resampling and the model."""
