"""DuckDB SQL stating what some queries return, used to test them."""
