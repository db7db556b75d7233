"""The sales data model: table schemas, cleaning transformations and validation rules."""
