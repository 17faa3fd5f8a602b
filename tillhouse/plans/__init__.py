"""Jobs that modify the warehouse: individual load steps and the pipelines built from them."""
