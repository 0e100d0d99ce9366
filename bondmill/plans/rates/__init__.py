"""Interest and inflation rate series, their snapshots, and contract yields and valuation."""
