"""Generic DataFrame operators of the warehouse build."""
