"""Fund switches and the fact table used to calculate specialist compensation for them."""
