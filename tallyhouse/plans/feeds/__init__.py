"""User and monthly sales JSON feeds: validation and schema drift."""
