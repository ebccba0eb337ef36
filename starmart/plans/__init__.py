"""Business plans of the warehouse: cleaning, conforming, modelling, reporting, auditing."""
