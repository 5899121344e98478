SELECT pitcher_id, name, throws FROM pitcher_dim
