"""Jobs that train models on fleet data.

Each job saves its trained model and evaluation metrics to a model folder. Existing models are never overwritten, so
every training run needs its own folder.
"""
