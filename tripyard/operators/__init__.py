"""DataFrame-to-DataFrame operators: reports, outliers, locations, upload versions, quality, approximate aggregates, clustering, model and forecast."""
