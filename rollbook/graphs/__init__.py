"""Graph algorithms over edge DataFrames."""
