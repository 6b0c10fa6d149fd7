"""Revenue, customer, product and delivery reports."""
