"""DataFrame-to-DataFrame operators: typing, cleaning, deduplication,
upserts, star-schema modelling and measures."""
