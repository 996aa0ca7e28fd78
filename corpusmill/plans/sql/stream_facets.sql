SELECT * FROM ${facet_terms}
