"""DataFrame transformations: validation and ingest, filters, search pages,
page walks, global positions, rollups, histograms and call replay."""
