"""Linear and embedding-network regressors that train and predict without collecting rows to the driver."""
