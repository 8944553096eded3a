"""DataFrame-to-DataFrame operators over listing, detail, page and taxonomy tables."""
