"""SCD Type 2 history tables for the shop's orders and accounts, and reports built on them."""
