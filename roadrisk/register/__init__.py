"""The accident register: keys, cleaning, the fact and dimension tables, and revisions."""
