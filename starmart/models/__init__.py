"""Star schema models, defined as lazy DataFrame transformations."""
