"""The three monthly marts, plus the client and loan drill-down tables used by dashboards."""
