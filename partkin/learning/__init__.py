"""Models trained on links, the catalog and the search log, each with an evaluation metric."""
