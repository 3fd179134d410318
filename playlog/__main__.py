from playlog.cli import main

raise SystemExit(main())
