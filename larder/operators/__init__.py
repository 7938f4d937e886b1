"""DataFrame-to-DataFrame operators over the catalog, sales, purchases, alerts and imports."""
