"""Data layer for both dashboards: filters, charts, captions and batch refreshes."""
