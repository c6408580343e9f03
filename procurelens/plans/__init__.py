"""Jobs that read a folder of input tables and run operators over them."""
