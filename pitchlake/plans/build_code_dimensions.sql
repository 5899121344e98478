SELECT dimension, id, value FROM dims
