"""flatlens: Spark jobs for apartment-listing market analytics.

Stored search-result and detail pages, or CSV exports, become typed listing tables that
are labelled, enriched, deduplicated, trimmed and binned, and then answer market
questions: prices by district, rooms, floor, building type, micro-district and
construction year, correlations, cross-tabulations, distribution summaries and JSON
documents for dashboards.
"""

__version__ = "0.1.0"
