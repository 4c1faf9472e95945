"""End-to-end table operations: cleaning, protocols, merging, models, reports."""
