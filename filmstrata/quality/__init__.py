"""Data quality profiles and audits of each layer's contents and the data lost between layers."""
