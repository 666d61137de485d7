from chartfold.cli import main

raise SystemExit(main())
