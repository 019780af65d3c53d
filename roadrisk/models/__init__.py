"""Independence tests and regressions for the factors associated with fatal accidents."""
