SELECT * FROM ${facet_drilldown}
