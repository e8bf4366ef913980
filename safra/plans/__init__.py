"""Multi-step jobs built from the operators: curation, warehouse load, scraping, reports."""
